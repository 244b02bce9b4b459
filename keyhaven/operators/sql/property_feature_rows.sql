-- One row per element of property.features.
SELECT f.feature_id, property_id, f.feature_type, f.feature_name, f.feature_value
FROM (SELECT property_id, unnest(features) AS f FROM property)
