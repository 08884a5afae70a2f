WITH counted AS (SELECT amount, date_trunc('month', invoice_date)::DATE AS billed, date_trunc('month', paid_at AT TIME ZONE 'UTC')::DATE AS paid
                 FROM invoices WHERE payment_status <> 'VOID'),
months AS (SELECT unnest(generate_series(min(least(billed, paid)), max(greatest(billed, paid)), INTERVAL 1 MONTH))::DATE AS month FROM counted),
sums AS (SELECT month,
                (SELECT coalesce(sum(amount), 0) FROM counted WHERE billed = month) AS billed_amount,
                (SELECT coalesce(sum(amount), 0) FROM counted WHERE paid = month) AS collected_amount,
                (SELECT coalesce(sum(amount), 0) FROM counted WHERE billed <= month) - (SELECT coalesce(sum(amount), 0) FROM counted WHERE paid <= month) AS closing,
                (SELECT count(*) FROM counted WHERE billed <= month) - (SELECT count(*) FROM counted WHERE paid <= month) AS open_invoices
         FROM months)
SELECT month, closing - billed_amount + collected_amount AS opening_balance, billed_amount, collected_amount, closing AS closing_balance, open_invoices
FROM sums ORDER BY month
