-- Mean days on market per property type, unsold listings counted up to the report date.
SELECT t.type_name,
       round(avg(coalesce(p.date_sold, DATE '2024-12-31') - p.date_listed), 2)::DOUBLE AS avg_days_on_market,
       count(*) AS properties_count
FROM property p JOIN property_type t ON t.type_id = p.property_type_id
GROUP BY t.type_name
