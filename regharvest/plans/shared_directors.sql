-- Current director names sitting on two or more boards of the merged store.
WITH d AS (
    SELECT company_id, unnest(directors.current_directors) AS p FROM merged_store
),
pairs AS (
    SELECT p.name_english AS name_english, company_id,
        max(CASE WHEN p.chairman_of_the_board_of_directors = 'Yes' THEN 1 ELSE 0 END) AS is_chair
    FROM d
    WHERE p.name_english IS NOT NULL AND NOT regexp_full_match(p.name_english, ' +')
    GROUP BY 1, 2
)
SELECT name_english, list_sort(list(company_id)) AS companies, count(*) AS n_companies, CAST(sum(is_chair) AS BIGINT) AS chair_count
FROM pairs
GROUP BY name_english
HAVING count(*) >= 2
