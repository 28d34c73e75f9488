-- uses: customer_loan_summary
SELECT * FROM customer_loan_summary
