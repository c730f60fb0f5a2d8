SELECT oldest AS oldest_birth_date, 2024 - year(oldest) AS oldest_age,
       youngest AS youngest_birth_date, 2024 - year(youngest) AS youngest_age
FROM (SELECT min(birth_date) AS oldest, max(birth_date) AS youngest FROM dim_customers)
