-- Per top-level field of the merged store: companies holding a value, holding
-- an empty one ('' or an empty array), and the store's size.
SELECT field, filled, empty, companies FROM (
    SELECT 'company_name_in_khmer' AS field, count(company_name_in_khmer) AS filled, count(*) FILTER (WHERE company_name_in_khmer = '') AS empty, count(*) AS companies FROM merged_store
    UNION ALL SELECT 'company_name_in_english', count(company_name_in_english), count(*) FILTER (WHERE company_name_in_english = ''), count(*) FROM merged_store
    UNION ALL SELECT 'original_entity_identifier', count(original_entity_identifier), count(*) FILTER (WHERE original_entity_identifier = ''), count(*) FROM merged_store
    UNION ALL SELECT 'company_status', count(company_status), count(*) FILTER (WHERE company_status = ''), count(*) FROM merged_store
    UNION ALL SELECT 'incorporation_date', count(incorporation_date), count(*) FILTER (WHERE incorporation_date = ''), count(*) FROM merged_store
    UNION ALL SELECT 're_registration_date', count(re_registration_date), count(*) FILTER (WHERE re_registration_date = ''), count(*) FROM merged_store
    UNION ALL SELECT 'tax_identification_number_tin', count(tax_identification_number_tin), count(*) FILTER (WHERE tax_identification_number_tin = ''), count(*) FROM merged_store
    UNION ALL SELECT 'tax_registration_date', count(tax_registration_date), count(*) FILTER (WHERE tax_registration_date = ''), count(*) FROM merged_store
    UNION ALL SELECT 'annual_return_last_filed_on', count(annual_return_last_filed_on), count(*) FILTER (WHERE annual_return_last_filed_on = ''), count(*) FROM merged_store
    UNION ALL SELECT 'previous_names', count(previous_names), 0, count(*) FROM merged_store
    UNION ALL SELECT 'business_activities', count(business_activities), count(*) FILTER (WHERE len(business_activities) = 0), count(*) FROM merged_store
    UNION ALL SELECT 'number_of_employees', count(number_of_employees), 0, count(*) FROM merged_store
    UNION ALL SELECT 'parent_company', count(parent_company), 0, count(*) FROM merged_store
    UNION ALL SELECT 'addresses', count(addresses), 0, count(*) FROM merged_store
    UNION ALL SELECT 'directors', count(directors), 0, count(*) FROM merged_store
)
