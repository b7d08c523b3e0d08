WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_date FROM cube_lines
)
SELECT
    calendar_date, date_trunc('year', calendar_date)::DATE AS year_start,
    date_trunc('quarter', calendar_date)::DATE AS quarter_start,
    date_trunc('month', calendar_date)::DATE AS month_start,
    dayofyear(calendar_date)::INTEGER AS day_of_year, (calendar_date - quarter_start + 1)::INTEGER AS day_of_quarter,
    day(calendar_date)::INTEGER AS day_of_month, month(calendar_date)::INTEGER AS month_of_year,
    (month(calendar_date) - month(quarter_start) + 1)::INTEGER AS month_of_quarter,
    quarter(calendar_date)::INTEGER AS quarter_of_year
FROM days
