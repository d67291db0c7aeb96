SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT profile_link) AS active_people,
    cohort_people, active_people / cohort_people AS retention
FROM (
    SELECT *, count(DISTINCT profile_link) OVER (PARTITION BY cohort_week) AS cohort_people
    FROM (
        SELECT profile_link, date_trunc('week', first_at)::DATE AS week,
            min(week) OVER (PARTITION BY profile_link) AS cohort_week
        FROM touches WHERE first_at IS NOT NULL
    )
)
GROUP BY cohort_week, week, cohort_people
