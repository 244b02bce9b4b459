-- Surrogate ids of every entity the feed creates, keyed by its natural key.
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
, p AS (
  SELECT source_seq, transaction_type,
         string_split(client_buyer_info, ' | ') AS bf, string_split(client_seller_info, ' | ') AS sf,
         string_split(client_contact_details, ' | ') AS cf
  FROM feed
), parties AS (
  SELECT source_seq, transaction_type, 'buyer' AS party, 0 AS rank, trim(bf[1]) AS name, trim(bf[2]) AS prof,
         trim(bf[4]) AS notes,
         CASE WHEN trim(bf[1]) <> '' AND len(cf) >= 2 THEN replace(cf[1], trim(bf[1]) || ': ', '') END AS given,
         CASE WHEN trim(bf[1]) <> '' AND len(cf) >= 2 THEN cf[2] END AS given_phone
  FROM p
  UNION ALL
  SELECT source_seq, transaction_type, 'seller', 1, trim(sf[1]), trim(sf[2]), trim(sf[4]), NULL, NULL FROM p
), cand AS (
  SELECT *, coalesce(given, replace(lower(name), ' ', '.') || '@email.com') AS email FROM parties
  WHERE name IS NOT NULL AND name <> ''
), firsts AS (
  SELECT DISTINCT ON (email) email, source_seq AS fs, rank AS fr FROM cand ORDER BY email, source_seq, rank
), new_clients AS (
  SELECT c.* FROM cand c JOIN firsts f ON f.email = c.email
  WHERE c.party = 'seller' OR c.given IS NULL
     OR (c.given NOT IN (SELECT email FROM client WHERE email IS NOT NULL) AND c.source_seq = f.fs AND c.rank = f.fr)
)
, w AS (
  SELECT *,
         CASE WHEN trim(listing_agent_name) <> '' THEN regexp_split_to_array(trim(listing_agent_name), '\s+') END AS lw,
         CASE WHEN trim(selling_agent_name) <> '' THEN regexp_split_to_array(trim(selling_agent_name), '\s+') END AS sw
  FROM feed
), ec AS (
  SELECT source_seq, 0 AS rank, listing_office_name, lw[1] AS first_name, array_to_string(lw[2:], ' ') AS last_name,
         coalesce(listing_agent_email, lower(lw[1]) || '@lumengate.example') AS email,
         listing_agent_phone AS phone,
         TRY_CAST(coalesce(nullif(CASE WHEN regexp_full_match(trim(listing_agent_commission_rate),
                                                             '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                       THEN TRY_CAST(round(CAST(trim(listing_agent_commission_rate) AS DECIMAL(38, 10)), 2)
                                                     AS DECIMAL(18, 2)) END, 0), 3) AS DECIMAL(4, 2)) AS commission_rate
  FROM w WHERE listing_agent_name IS NOT NULL
  UNION ALL
  SELECT source_seq, 1, listing_office_name, sw[1], array_to_string(sw[2:], ' '),
         coalesce(selling_agent_email, lower(sw[1]) || '@lumengate.example'), selling_agent_phone,
         CAST(2.50 AS DECIMAL(4, 2))
  FROM w WHERE selling_agent_name IS NOT NULL
), fresh AS (
  SELECT * FROM ec WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM employee WHERE email IS NOT NULL)
), emp_firsts AS (SELECT DISTINCT ON (email) * FROM fresh ORDER BY email, source_seq, rank)
, txr AS (
  SELECT source_seq, transaction_id,
         coalesce(nullif(CASE WHEN regexp_full_match(trim(final_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(round(CAST(trim(final_price) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END, 0), nullif(CASE WHEN regexp_full_match(trim(offer_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(round(CAST(trim(offer_amount) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END, 0)) IS NOT NULL AS has_tx
  FROM feed
)
, office_rows AS (
  SELECT listing_office_name AS office_name, min(source_seq) AS seq FROM feed
  WHERE listing_office_name IS NOT NULL
    AND listing_office_name NOT IN (SELECT office_name FROM office WHERE office_name IS NOT NULL)
  GROUP BY 1
), office_coded AS (
  SELECT *, substr(replace(replace(replace(replace(office_name, ' ', ''), 'Lumen', 'LG'), 'Gate', ''), 'Realty', ''),
                   1, 10) AS code
  FROM office_rows
), office_kept AS (
  SELECT DISTINCT ON (code) * FROM office_coded
  WHERE code NOT IN (SELECT office_code FROM office WHERE office_code IS NOT NULL) ORDER BY code, seq
), listing_keys AS (
  SELECT coalesce(mls_listing_number, '#' || CAST(source_seq AS VARCHAR)) AS k, min(source_seq) AS seq,
         min(mls_listing_number) AS mls
  FROM feed GROUP BY 1
)
SELECT 'office' AS entity, office_name AS natural_key, CAST(1000000000000000 + seq * 4 AS BIGINT) AS id FROM office_kept
UNION ALL
SELECT 'employee', email, CAST(1000000000000000 + source_seq * 4 + rank AS BIGINT) FROM emp_firsts
UNION ALL
SELECT 'client', CAST(source_seq AS VARCHAR) || ':' || party, CAST(1000000000000000 + source_seq * 4 + rank AS BIGINT)
FROM new_clients
UNION ALL
SELECT 'property', k, CAST(1000000000000000 + seq * 4 AS BIGINT) FROM listing_keys
WHERE mls IS NULL OR mls NOT IN (SELECT mls_number FROM property WHERE mls_number IS NOT NULL)
UNION ALL
SELECT 'transaction', transaction_id, CAST(1000000000000000 + min(source_seq) * 4 AS BIGINT) FROM txr
WHERE has_tx AND transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_code FROM deal WHERE transaction_code IS NOT NULL)
GROUP BY transaction_id
