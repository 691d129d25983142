-- Deals that have a name and were not entered for testing.
select * from deals where not regexp_matches(deal_name, 'TEST|Dummy|Ops Testing')
