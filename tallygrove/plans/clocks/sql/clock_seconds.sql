-- uses: clock_readings
SELECT entry_id, clock, seconds, error FROM clock_readings
