-- The store after the feed: per company and field, the present value of the
-- feed row with the largest seq, else the stored value.
WITH latest AS (
    SELECT company_id,
        arg_max(company_name_in_khmer, seq) FILTER (WHERE company_name_in_khmer IS NOT NULL) AS company_name_in_khmer,
        arg_max(company_name_in_english, seq) FILTER (WHERE company_name_in_english IS NOT NULL) AS company_name_in_english,
        arg_max(original_entity_identifier, seq) FILTER (WHERE original_entity_identifier IS NOT NULL) AS original_entity_identifier,
        arg_max(company_status, seq) FILTER (WHERE company_status IS NOT NULL) AS company_status,
        arg_max(incorporation_date, seq) FILTER (WHERE incorporation_date IS NOT NULL) AS incorporation_date,
        arg_max(re_registration_date, seq) FILTER (WHERE re_registration_date IS NOT NULL) AS re_registration_date,
        arg_max(tax_identification_number_tin, seq) FILTER (WHERE tax_identification_number_tin IS NOT NULL) AS tax_identification_number_tin,
        arg_max(tax_registration_date, seq) FILTER (WHERE tax_registration_date IS NOT NULL) AS tax_registration_date,
        arg_max(annual_return_last_filed_on, seq) FILTER (WHERE annual_return_last_filed_on IS NOT NULL) AS annual_return_last_filed_on,
        arg_max(previous_names, seq) FILTER (WHERE previous_names IS NOT NULL) AS previous_names,
        arg_max(business_activities, seq) FILTER (WHERE business_activities IS NOT NULL) AS business_activities,
        arg_max(number_of_employees, seq) FILTER (WHERE number_of_employees IS NOT NULL) AS number_of_employees,
        arg_max(parent_company, seq) FILTER (WHERE parent_company IS NOT NULL) AS parent_company,
        arg_max(addresses, seq) FILTER (WHERE addresses IS NOT NULL) AS addresses,
        arg_max(directors, seq) FILTER (WHERE directors IS NOT NULL) AS directors
    FROM record_feed
    GROUP BY company_id
)
SELECT coalesce(n.company_id, o.company_id) AS company_id,
    coalesce(n.company_name_in_khmer, o.company_name_in_khmer) AS company_name_in_khmer,
    coalesce(n.company_name_in_english, o.company_name_in_english) AS company_name_in_english,
    coalesce(n.original_entity_identifier, o.original_entity_identifier) AS original_entity_identifier,
    coalesce(n.company_status, o.company_status) AS company_status,
    coalesce(n.incorporation_date, o.incorporation_date) AS incorporation_date,
    coalesce(n.re_registration_date, o.re_registration_date) AS re_registration_date,
    coalesce(n.tax_identification_number_tin, o.tax_identification_number_tin) AS tax_identification_number_tin,
    coalesce(n.tax_registration_date, o.tax_registration_date) AS tax_registration_date,
    coalesce(n.annual_return_last_filed_on, o.annual_return_last_filed_on) AS annual_return_last_filed_on,
    coalesce(n.previous_names, o.previous_names) AS previous_names,
    coalesce(n.business_activities, o.business_activities) AS business_activities,
    coalesce(n.number_of_employees, o.number_of_employees) AS number_of_employees,
    coalesce(n.parent_company, o.parent_company) AS parent_company,
    coalesce(n.addresses, o.addresses) AS addresses,
    coalesce(n.directors, o.directors) AS directors
FROM store_records o FULL OUTER JOIN latest n ON o.company_id = n.company_id
