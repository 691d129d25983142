-- Companies with their name keys.
select company_id, name_key from {{ name_keys }} where company_id is not null
