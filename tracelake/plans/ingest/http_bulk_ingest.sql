SELECT * EXCLUDE (received_at, endpoint) FROM posted_events WHERE endpoint = '/bulkUpload'
