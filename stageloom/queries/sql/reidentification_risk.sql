WITH
-- include: current_versions
SELECT c_birth_year, c_birth_country, c_email_domain, count(*) AS n_customers, count(*) < 3 AS at_risk
FROM current_versions GROUP BY ALL
