-- uses: v_installment_tracker
SELECT installment_no, month_label, fiscal_year, amount_per_beneficiary_rs,
       (beneficiaries_paid * 0.00001)::DECIMAL(10, 5) AS beneficiaries_paid_lakh,
       total_disbursed_cr_rs, cumulative_disbursed_cr_rs, beneficiary_change_mom,
       amount_per_beneficiary_rs = 3000 AS is_double_payment,
       CASE WHEN installment_no IN (1, 4, 7, 11, 17)
            THEN format('₹{:,} Cr', round_even(cumulative_disbursed_cr_rs, 0)::BIGINT) END AS cumulative_label
FROM v_installment_tracker
