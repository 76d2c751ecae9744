SELECT * FROM int_payments
