-- One commission per feed transaction from the total and split text; the first qualifying row wins.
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
, sp AS (
  SELECT *, string_split(commission_split_info, ', ') AS _p FROM feed
), splits AS (
  SELECT *,
    list_filter(list_transform(list_filter(_p, lambda p: p LIKE '%Listing:%'),
                               lambda p: CASE WHEN regexp_full_match(replace(p, 'Listing:', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(round(TRY_CAST(trim(replace(p, 'Listing:', '')) AS DECIMAL(38, 10)), 2) AS DECIMAL(30, 2)) END), lambda v: v IS NOT NULL)[-1]
      AS split_listing,
    list_filter(list_transform(list_filter(_p, lambda p: p LIKE '%Selling:%' AND p NOT LIKE '%Listing:%'),
                               lambda p: CASE WHEN regexp_full_match(replace(p, 'Selling:', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(round(TRY_CAST(trim(replace(p, 'Selling:', '')) AS DECIMAL(38, 10)), 2) AS DECIMAL(30, 2)) END), lambda v: v IS NOT NULL)[-1]
      AS split_selling
  FROM sp
)
, tx AS (
  SELECT *, CASE WHEN regexp_full_match(trim(final_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(round(CAST(trim(final_price) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS _final, CASE WHEN regexp_full_match(trim(offer_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(round(CAST(trim(offer_amount) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS _offer, CASE WHEN regexp_full_match(trim(list_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(round(CAST(trim(list_price) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS _list,
         CASE WHEN regexp_full_match(trim(offer_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try(make_date(CAST(split_part(trim(offer_date), '-', 1) AS INTEGER),
                               CAST(split_part(trim(offer_date), '-', 2) AS INTEGER),
                               CAST(split_part(trim(offer_date), '-', 3) AS INTEGER)))
            WHEN regexp_full_match(trim(offer_date), '[0-9]{1,2}/[0-9]{1,2}/([0-9]{4}|[0-9]{2})')
            THEN try(make_date(
                   CASE WHEN length(split_part(trim(offer_date), '/', 3)) = 2
                        THEN CASE WHEN CAST(split_part(trim(offer_date), '/', 3) AS INTEGER) < 70
                                  THEN 2000 ELSE 1900 END + CAST(split_part(trim(offer_date), '/', 3) AS INTEGER)
                        ELSE CAST(split_part(trim(offer_date), '/', 3) AS INTEGER) END,
                   CAST(split_part(trim(offer_date), '/', 1) AS INTEGER),
                   CAST(split_part(trim(offer_date), '/', 2) AS INTEGER))) END AS _offer_date, CASE WHEN regexp_full_match(trim(listing_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try(make_date(CAST(split_part(trim(listing_date), '-', 1) AS INTEGER),
                               CAST(split_part(trim(listing_date), '-', 2) AS INTEGER),
                               CAST(split_part(trim(listing_date), '-', 3) AS INTEGER)))
            WHEN regexp_full_match(trim(listing_date), '[0-9]{1,2}/[0-9]{1,2}/([0-9]{4}|[0-9]{2})')
            THEN try(make_date(
                   CASE WHEN length(split_part(trim(listing_date), '/', 3)) = 2
                        THEN CASE WHEN CAST(split_part(trim(listing_date), '/', 3) AS INTEGER) < 70
                                  THEN 2000 ELSE 1900 END + CAST(split_part(trim(listing_date), '/', 3) AS INTEGER)
                        ELSE CAST(split_part(trim(listing_date), '/', 3) AS INTEGER) END,
                   CAST(split_part(trim(listing_date), '/', 1) AS INTEGER),
                   CAST(split_part(trim(listing_date), '/', 2) AS INTEGER))) END AS _listing_date, CASE WHEN regexp_full_match(trim(accepted_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try(make_date(CAST(split_part(trim(accepted_date), '-', 1) AS INTEGER),
                               CAST(split_part(trim(accepted_date), '-', 2) AS INTEGER),
                               CAST(split_part(trim(accepted_date), '-', 3) AS INTEGER)))
            WHEN regexp_full_match(trim(accepted_date), '[0-9]{1,2}/[0-9]{1,2}/([0-9]{4}|[0-9]{2})')
            THEN try(make_date(
                   CASE WHEN length(split_part(trim(accepted_date), '/', 3)) = 2
                        THEN CASE WHEN CAST(split_part(trim(accepted_date), '/', 3) AS INTEGER) < 70
                                  THEN 2000 ELSE 1900 END + CAST(split_part(trim(accepted_date), '/', 3) AS INTEGER)
                        ELSE CAST(split_part(trim(accepted_date), '/', 3) AS INTEGER) END,
                   CAST(split_part(trim(accepted_date), '/', 1) AS INTEGER),
                   CAST(split_part(trim(accepted_date), '/', 2) AS INTEGER))) END AS _accepted,
         CASE WHEN regexp_full_match(trim(closing_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try(make_date(CAST(split_part(trim(closing_date), '-', 1) AS INTEGER),
                               CAST(split_part(trim(closing_date), '-', 2) AS INTEGER),
                               CAST(split_part(trim(closing_date), '-', 3) AS INTEGER)))
            WHEN regexp_full_match(trim(closing_date), '[0-9]{1,2}/[0-9]{1,2}/([0-9]{4}|[0-9]{2})')
            THEN try(make_date(
                   CASE WHEN length(split_part(trim(closing_date), '/', 3)) = 2
                        THEN CASE WHEN CAST(split_part(trim(closing_date), '/', 3) AS INTEGER) < 70
                                  THEN 2000 ELSE 1900 END + CAST(split_part(trim(closing_date), '/', 3) AS INTEGER)
                        ELSE CAST(split_part(trim(closing_date), '/', 3) AS INTEGER) END,
                   CAST(split_part(trim(closing_date), '/', 1) AS INTEGER),
                   CAST(split_part(trim(closing_date), '/', 2) AS INTEGER))) END AS _closing,
         CASE status_current WHEN 'SOLD' THEN 'completed' WHEN 'RENTED' THEN 'completed' WHEN 'ACTIVE' THEN 'pending'
              WHEN 'PENDING' THEN 'in_escrow' ELSE 'pending' END AS _status
  FROM splits
), txa AS (
  SELECT *, coalesce(nullif(_final, 0), nullif(_offer, 0)) AS amount FROM tx
), has_tx AS (
  SELECT * FROM txa WHERE transaction_id IS NOT NULL AND amount IS NOT NULL
)
, c AS (
  SELECT transaction_id AS transaction_code, source_seq, nullif(CASE WHEN regexp_full_match(trim(commission_total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(round(CAST(trim(commission_total) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END, 0) AS total,
         nullif(split_listing, 0) AS l, nullif(split_selling, 0) AS s, selling_agent_name,
         CASE payout_status WHEN 'Pending' THEN 'pending' WHEN 'PAID' THEN 'paid' WHEN 'Approved' THEN 'approved'
              ELSE 'pending' END AS payout_status
  FROM has_tx
), v AS (
  SELECT *,
         CASE WHEN l IS NOT NULL THEN l WHEN selling_agent_name IS NOT NULL AND s IS NOT NULL THEN round(total * 0.5, 2)
              ELSE total END AS la,
         CASE WHEN l IS NOT NULL THEN coalesce(s, 0) WHEN selling_agent_name IS NOT NULL AND s IS NOT NULL
              THEN round(total * 0.5, 2) ELSE 0 END AS sa
  FROM c WHERE total IS NOT NULL
), first AS (SELECT DISTINCT ON (transaction_code) * FROM v ORDER BY transaction_code, source_seq)
SELECT transaction_code, source_seq, TRY_CAST(total AS DECIMAL(10, 2)) AS total_commission_amount,
       TRY_CAST(la AS DECIMAL(10, 2)) AS listing_agent_amount, TRY_CAST(sa AS DECIMAL(10, 2)) AS selling_agent_amount,
       payout_status, CAST(50 AS DECIMAL(4, 2)) AS office_split_percentage
FROM first
WHERE transaction_code NOT IN (SELECT transaction_code FROM deal WHERE commission IS NOT NULL AND transaction_code IS NOT NULL)
