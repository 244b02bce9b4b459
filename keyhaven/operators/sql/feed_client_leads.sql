-- A converted lead for each feed buyer with a lead source.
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
, pf AS (
  SELECT *, string_split(client_buyer_info, ' | ') AS _f FROM feed
), pr AS (
  SELECT *, trim(_f[1]) AS b_name, trim(_f[2]) AS b_profession, trim(_f[3]) AS _budget, trim(_f[4]) AS b_notes FROM pf
), pb AS (
  SELECT *, coalesce(_budget LIKE '%Budget%' AND replace(_budget, 'Budget ', '') LIKE '%-%', false) AS _range,
         string_split(replace(_budget, 'Budget ', ''), '-') AS _parts
  FROM pr
), pn AS (
  SELECT *, CASE WHEN regexp_full_match(replace(replace(_parts[1], 'M', ''), 'K', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(round(TRY_CAST(trim(replace(replace(_parts[1], 'M', ''), 'K', '')) AS DECIMAL(38, 10)), 10) AS DECIMAL(30, 10)) END AS _lo,
            CASE WHEN regexp_full_match(replace(replace(_parts[2], 'M', ''), 'K', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(round(TRY_CAST(trim(replace(replace(_parts[2], 'M', ''), 'K', '')) AS DECIMAL(38, 10)), 10) AS DECIMAL(30, 10)) END AS _hi
  FROM pb
), profiles AS (
  SELECT *,
    TRY_CAST(round(CASE WHEN _range AND _lo IS NOT NULL AND _hi IS NOT NULL
                        THEN CASE WHEN _parts[1] LIKE '%M%' THEN _lo * 1000000 WHEN _parts[1] LIKE '%K%' THEN _lo * 1000
                                  ELSE _lo END
                        WHEN _range AND _lo IS NOT NULL THEN _lo END, 2) AS DECIMAL(14, 2)) AS b_budget_min,
    TRY_CAST(round(CASE WHEN _range AND _lo IS NOT NULL AND _hi IS NOT NULL
                        THEN CASE WHEN _parts[2] LIKE '%M%' THEN _hi * 1000000 WHEN _parts[2] LIKE '%K%' THEN _hi * 1000
                                  ELSE _hi END END, 2) AS DECIMAL(14, 2)) AS b_budget_max
  FROM pn
)
, l AS (
  SELECT *, regexp_split_to_array(b_name, '\s+') AS w FROM profiles
  WHERE client_buyer_info IS NOT NULL AND lead_source IS NOT NULL AND b_name IS NOT NULL AND b_name <> ''
)
SELECT source_seq, coalesce(w[1], 'Unknown') AS first_name, coalesce(array_to_string(w[2:], ' '), '') AS last_name,
       CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS phone,
       CASE lead_source WHEN 'Website' THEN 'website' WHEN 'Social Media' THEN 'social_media'
            WHEN 'Referral' THEN 'referral' WHEN 'Walk-in' THEN 'walk_in' WHEN 'Open House' THEN 'walk_in'
            WHEN 'Direct Marketing' THEN 'advertisement' WHEN 'Direct Mail' THEN 'advertisement'
            ELSE 'other' END AS lead_source,
       CASE WHEN b_budget_max IS NOT NULL AND b_budget_max <> 0 AND b_budget_max < 50000 THEN 'renting'
            ELSE 'buying' END AS interest_type,
       TRY_CAST(b_budget_min AS DECIMAL(12, 2)) AS budget_min, TRY_CAST(b_budget_max AS DECIMAL(12, 2)) AS budget_max,
       'converted' AS lead_status, b_notes AS notes
FROM l
