-- New offices for listing office names the office table lacks; first row per name, first name per code.
WITH feed AS (
  SELECT DISTINCT ON (source_seq) source_seq, received_at,
    CASE WHEN transaction_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE transaction_id END AS transaction_id,
    CASE WHEN transaction_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE transaction_type END AS transaction_type,
    CASE WHEN status_current IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE status_current END AS status_current,
    CASE WHEN listing_office_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE listing_office_name END AS listing_office_name,
    CASE WHEN listing_office_phone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE listing_office_phone END AS listing_office_phone,
    CASE WHEN listing_office_address IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE listing_office_address END AS listing_office_address,
    CASE WHEN property_address_full IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE property_address_full END AS property_address_full,
    CASE WHEN listing_agent_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE listing_agent_name END AS listing_agent_name,
    CASE WHEN listing_agent_email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE listing_agent_email END AS listing_agent_email,
    CASE WHEN listing_agent_phone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE listing_agent_phone END AS listing_agent_phone,
    CASE WHEN listing_agent_commission_rate IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE listing_agent_commission_rate END AS listing_agent_commission_rate,
    CASE WHEN selling_agent_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE selling_agent_name END AS selling_agent_name,
    CASE WHEN selling_agent_email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE selling_agent_email END AS selling_agent_email,
    CASE WHEN selling_agent_phone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE selling_agent_phone END AS selling_agent_phone,
    CASE WHEN client_buyer_info IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE client_buyer_info END AS client_buyer_info,
    CASE WHEN client_seller_info IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE client_seller_info END AS client_seller_info,
    CASE WHEN client_contact_details IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE client_contact_details END AS client_contact_details,
    CASE WHEN mls_listing_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE mls_listing_number END AS mls_listing_number,
    CASE WHEN property_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE property_type END AS property_type,
    CASE WHEN bed_bath_info IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE bed_bath_info END AS bed_bath_info,
    CASE WHEN square_feet IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE square_feet END AS square_feet,
    CASE WHEN property_features_list IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE property_features_list END AS property_features_list,
    CASE WHEN list_price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE list_price END AS list_price,
    CASE WHEN offer_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE offer_amount END AS offer_amount,
    CASE WHEN final_price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE final_price END AS final_price,
    CASE WHEN appraisal_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE appraisal_amount END AS appraisal_amount,
    CASE WHEN listing_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE listing_date END AS listing_date,
    CASE WHEN offer_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE offer_date END AS offer_date,
    CASE WHEN accepted_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE accepted_date END AS accepted_date,
    CASE WHEN closing_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE closing_date END AS closing_date,
    CASE WHEN inspection_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE inspection_date END AS inspection_date,
    CASE WHEN appointment_history IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE appointment_history END AS appointment_history,
    CASE WHEN commission_total IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE commission_total END AS commission_total,
    CASE WHEN commission_split_info IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE commission_split_info END AS commission_split_info,
    CASE WHEN payout_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payout_status END AS payout_status,
    CASE WHEN documents_required IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE documents_required END AS documents_required,
    CASE WHEN lead_source IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE lead_source END AS lead_source,
    CASE WHEN monthly_rent IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE monthly_rent END AS monthly_rent,
    CASE WHEN security_deposit IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE security_deposit END AS security_deposit,
    CASE WHEN lease_start_end IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE lease_start_end END AS lease_start_end,
    CASE WHEN lease_terms IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE lease_terms END AS lease_terms,
    CASE WHEN campaign_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE campaign_type END AS campaign_type,
    CASE WHEN marketing_spend IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE marketing_spend END AS marketing_spend
  FROM listing_feed ORDER BY source_seq
)
, oa_a AS (
  SELECT source_seq, listing_office_address AS raw,
         CASE WHEN trim(listing_office_address) = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_split_to_array(trim(listing_office_address), '\s+') END AS t
  FROM feed
), oa_b AS (
  SELECT *, len(t) AS n, t[1:len(t) - 2] AS rest,
         list_transform(t[1:len(t) - 2], lambda w: regexp_matches(w, '^\p{Lu}')) AS caps
  FROM oa_a
), oa_c AS (
  SELECT *, list_max(list_transform(caps, lambda x, i: CASE WHEN x THEN i END)) AS e FROM oa_b
), oa_d AS (
  SELECT *, coalesce(list_max(list_transform(caps, lambda x, i: CASE WHEN NOT x AND i < e THEN i END)), 0) + 1 AS s
  FROM oa_c
), oa AS (
  SELECT source_seq,
         CASE WHEN raw IS NULL THEN NULL WHEN n >= 4 THEN nullif(array_to_string(
              CASE WHEN e IS NULL THEN rest ELSE list_concat(rest[1:s - 1], rest[e + 1:len(rest)]) END, ' '), '')
              ELSE raw END AS address,
         CASE WHEN n >= 4 AND e IS NOT NULL THEN nullif(array_to_string(rest[s:e], ' '), '') END AS city,
         CASE WHEN n >= 4 THEN t[n - 1] END AS state,
         CASE WHEN n >= 4 THEN t[n] END AS zip_code
  FROM oa_d
)
, rows AS (
  SELECT f.source_seq, f.listing_office_name AS office_name, f.listing_office_address, f.listing_office_phone,
         oa.address, oa.city, oa.state, oa.zip_code
  FROM feed f JOIN oa ON oa.source_seq = f.source_seq
  WHERE f.listing_office_name IS NOT NULL
    AND f.listing_office_name NOT IN (SELECT office_name FROM office WHERE office_name IS NOT NULL)
), firsts AS (SELECT DISTINCT ON (office_name) * FROM rows ORDER BY office_name, source_seq)
, coded AS (
  SELECT *, substr(replace(replace(replace(replace(office_name, ' ', ''), 'Lumen', 'LG'), 'Gate', ''), 'Realty', ''),
                   1, 10) AS office_code
  FROM firsts
), fresh AS (
  SELECT * FROM coded WHERE office_code NOT IN (SELECT office_code FROM office WHERE office_code IS NOT NULL)
), kept AS (SELECT DISTINCT ON (office_code) * FROM fresh ORDER BY office_code, source_seq)
SELECT office_name, CAST(1000000000000000 + source_seq * 4 AS BIGINT) AS office_id, office_code,
       coalesce(address, listing_office_address) AS address, coalesce(city, 'New York') AS city,
       coalesce(state, 'NY') AS state, coalesce(zip_code, '10001') AS zip_code, listing_office_phone AS phone,
       'info@' || lower(office_code) || '.com' AS email
FROM kept
