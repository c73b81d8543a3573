-- uses: recorded_loop_ends
SELECT * EXCLUDE (next_stage, next_attempt) FROM recorded_loop_ends WHERE final_status IS NOT NULL
