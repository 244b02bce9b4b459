-- One row per deal with a commission, with the deal's agents.
SELECT commission.commission_id AS commission_id, transaction_id,
       commission.total_commission_amount AS total_commission_amount, listing_agent_id,
       commission.listing_agent_amount AS listing_agent_amount, selling_agent_id,
       commission.selling_agent_amount AS selling_agent_amount,
       commission.office_split_percentage AS office_split_percentage,
       commission.payout_status AS payout_status, commission.payout_date AS payout_date,
       commission.created_at AS created_at
FROM deal WHERE commission IS NOT NULL
