-- Reference result of the contract_violations query, in DuckDB SQL over the raw tables.
SELECT 'payments' AS table_name, 'repeated_id' AS rule, COUNT(*) - COUNT(DISTINCT transaction_id) AS violations FROM payments
UNION ALL SELECT 'payments', 'unknown_sender', COUNT(*) FROM payments p WHERE NOT EXISTS (SELECT 1 FROM payers u WHERE u.user_id = p.user_id)
UNION ALL SELECT 'payments', 'unknown_merchant', COUNT(*) FROM payments p WHERE p.receiver_type = 'Merchant' AND NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id = p.receiver_id)
UNION ALL SELECT 'payments', 'amount_range', COUNT(*) FROM payments WHERE amount <= 0 OR amount > 100000
UNION ALL SELECT 'payments', 'bad_category', COUNT(*) FROM payments WHERE (transaction_type IS NOT NULL AND transaction_type NOT IN ('P2P', 'P2M', 'Bill Payment', 'Recharge', 'EMI', 'Subscription')) OR (payment_app IS NOT NULL AND payment_app NOT IN ('GPay', 'PhonePe', 'Paytm', 'BHIM', 'Amazon Pay', 'WhatsApp Pay')) OR (device_type IS NOT NULL AND device_type NOT IN ('Android', 'iOS', 'Web')) OR (status IS NOT NULL AND status NOT IN ('Success', 'Failed', 'Pending')) OR (receiver_type IS NOT NULL AND receiver_type NOT IN ('Merchant', 'User'))
UNION ALL SELECT 'payments', 'missing_kyc', COUNT(*) FROM payments WHERE user_kyc_status IS NULL
UNION ALL SELECT 'payers', 'missing_kyc', COUNT(*) FROM payers WHERE kyc_status IS NULL
UNION ALL SELECT 'fraud_labels', 'unknown_transaction', COUNT(*) FROM fraud_labels l WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.transaction_id = l.transaction_id)
