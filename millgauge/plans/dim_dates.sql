-- Every day from the first to the last production date.
SELECT first_date + n::INTEGER AS date_day,
       year(date_day) AS year,
       month(date_day) AS month,
       day(date_day) AS day,
       strftime(date_day, '%Y-%m') AS year_month,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month(date_day)] AS month_name,
       dayofweek(date_day) AS day_of_week,
       isodow(date_day) >= 6 AS is_weekend
FROM (SELECT first_date, unnest(range(n_days)) AS n FROM ${production_period})
