SELECT * FROM payouts
