-- uses: letters
-- omits: body
SELECT * EXCLUDE (alert_kind, alert_id) FROM letters WHERE alert_kind = 'fraud_card'
