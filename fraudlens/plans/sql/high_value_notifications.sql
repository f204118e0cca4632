-- uses: letters
-- omits: body
SELECT * EXCLUDE (alert_kind, watchlist_id) FROM letters WHERE alert_kind = 'high_value'
