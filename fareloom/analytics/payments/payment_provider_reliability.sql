SELECT payment_provider, currency,
       date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS payment_month,
       count(*) AS attempts,
       count(*) FILTER (payment_status = 'success') AS successes,
       count(*) FILTER (payment_status = 'failed') AS failures,
       failures / nullif(successes + failures, 0) AS failure_rate,
       ifnull(sum(payment_amount) FILTER (payment_status = 'success'), 0) AS settled_amount,
       ifnull(sum(payment_fee) FILTER (payment_status = 'success'), 0) AS settled_fee,
       if(settled_amount > 0, settled_fee / settled_amount, NULL) AS fee_rate
FROM stg_payments
GROUP BY payment_provider, currency, payment_month
