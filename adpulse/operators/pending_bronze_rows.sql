-- Bronze rows still waiting for cleaning.
SELECT * FROM bronze_events WHERE processed = false
