-- The lines of each resent date's last resend.
SELECT * EXCLUDE (resend_no) FROM purchase_resends
QUALIFY resend_no = max(resend_no) OVER (PARTITION BY batch_date)
