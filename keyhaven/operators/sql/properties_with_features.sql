-- Listings with both a pool and a garage feature, with all their feature names sorted.
SELECT property_id, address, city, state,
       array_to_string(list_sort(list_filter(list_transform(features, lambda f: f.feature_name),
                                             lambda n: n IS NOT NULL)), ', ') AS features
FROM property
WHERE len(list_filter(features, lambda f: lower(f.feature_name) LIKE '%pool%')) > 0
  AND len(list_filter(features, lambda f: lower(f.feature_name) LIKE '%garage%')) > 0
