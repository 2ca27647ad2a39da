-- uses: lenient_applicants
SELECT suspension_rejection_reason AS reason, (row_number() OVER (ORDER BY count(*) DESC, reason))::INT AS place,
       if(length(reason) > 40, reason[:40] || '…', reason) AS short_label, count(*) AS applicants
FROM lenient_applicants
WHERE application_status IN ('suspended due to ineligibility', 'suspended due to pending verification')
  AND reason IS NOT NULL
GROUP BY reason
QUALIFY place <= 8
