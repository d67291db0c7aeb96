WITH readings AS (
    SELECT profile_link, scraped_at, arg_max(trim(occupation, WHITE_SPACE), row_seq) AS occupation
    FROM person_rows
    WHERE scraped_at IS NOT NULL AND trim(occupation, WHITE_SPACE) NOT IN ('', '--')
    GROUP BY ALL
)
SELECT profile_link, row_number() OVER person::INT AS version, occupation, scraped_at AS valid_from,
    lead(scraped_at) OVER person AS valid_to
FROM (
    SELECT * FROM readings
    QUALIFY occupation IS DISTINCT FROM lag(occupation) OVER (PARTITION BY profile_link ORDER BY scraped_at)
)
WINDOW person AS (PARTITION BY profile_link ORDER BY scraped_at)
