-- uses: clock_readings
SELECT entry_id, clock, seconds_partial, seconds_full FROM clock_readings
