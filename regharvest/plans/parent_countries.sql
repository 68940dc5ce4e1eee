-- Overseas companies of the merged store per parent country of registration.
SELECT parent_company.country_of_registration_of_parent_company AS country, count(*) AS companies
FROM merged_store
WHERE parent_company IS NOT NULL
GROUP BY 1
