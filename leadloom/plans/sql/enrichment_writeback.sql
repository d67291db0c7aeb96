SELECT * FROM (
    SELECT vid, domain,
        nullif(total_funding, try_cast(regexp_extract(props['total_funding'], '^[0-9]+(\.[0-9]+)?$') AS DOUBLE))
            AS total_funding,
        nullif(latest_funding_stage, props['latest_funding_stage']) AS latest_funding_stage,
        nullif(latest_funding_date, props['latest_funding_date']) AS latest_funding_date
    FROM current_contacts JOIN organizations USING (domain)
) WHERE total_funding IS NOT NULL OR latest_funding_stage IS NOT NULL OR latest_funding_date IS NOT NULL
