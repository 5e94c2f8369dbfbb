SELECT deposit_id,
       min(deposit_id) OVER (PARTITION BY donor_id, amount, deposit_date, campaign_id, payment_method)
           AS original_deposit_id,
       donor_id, amount
FROM funds
WHERE donor_id IS NOT NULL AND amount IS NOT NULL AND deposit_date IS NOT NULL
QUALIFY deposit_id > original_deposit_id
