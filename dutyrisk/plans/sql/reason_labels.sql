-- Standardised reason label for the 29 known codes.
SELECT reasoncode, reasoncode || ' - ' || CASE reasoncode
    WHEN 'R_R01' THEN 'RFI'
    WHEN 'R_C01' THEN 'Credit Not Processed'
    WHEN 'R_C02' THEN 'Refund Not Received'
    WHEN 'R_C03' THEN 'Cancelled Merchandise'
    WHEN 'R_C04' THEN 'Merchandise/item Not Received'
    WHEN 'R_C05' THEN 'Not As Described or Defective'
    WHEN 'R_C06' THEN 'Goods/services returned or refused'
    WHEN 'R_C07' THEN 'Refused/services/merchandise Credit Due'
    WHEN 'R_C08' THEN 'Goods/services not received or only partially received'
    WHEN 'R_C09' THEN 'Paid Another Way'
    WHEN 'R_C10' THEN 'Authorization Non-Compliance'
    WHEN 'R_C11' THEN 'Incorrect Translation Code/Amount'
    WHEN 'R_C12' THEN 'Cardholder Request Due to Dispute'
    WHEN 'R_C13' THEN 'Cardholder Dispute'
    WHEN 'R_C14' THEN 'Account Number Not On File'
    WHEN 'R_C15' THEN 'Authorization Related Chargeback'
    WHEN 'R_C16' THEN 'Duplicate Charge'
    WHEN 'R_C17' THEN 'Overcharge'
    WHEN 'R_C18' THEN 'Blank'
    WHEN 'R_C19' THEN 'Blank'
    WHEN 'R_F00' THEN 'Full Recourse-Fraud'
    WHEN 'R_F01' THEN 'Fraud'
    WHEN 'R_F02' THEN 'Unauthorized Transaction'
    WHEN 'R_F03' THEN 'No Cardholder Authorization'
    WHEN 'R_F04' THEN 'Fraud - Cardholder did not authorise or participate in transaction'
    WHEN 'R_F05' THEN 'Code not allowable for dispute'
    WHEN 'R_F06' THEN 'Fraud - Card not Present'
    WHEN 'R_F07' THEN 'Fraud - Card Absent'
    WHEN 'R_F08' THEN 'Fraud - Cardholder Does Not Recognize Fraud 4863'
  END AS standardized_reason_code
FROM (SELECT DISTINCT reasoncode FROM chargebacks) t
