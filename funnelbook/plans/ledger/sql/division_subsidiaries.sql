-- Ids of the division's legal entities.
select subsidiary_id from subsidiaries where regexp_matches(subsidiary_name, '(?s)North.*West|N/W|NW')
