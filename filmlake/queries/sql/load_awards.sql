-- uses: numbered_awards
SELECT award_id, event_name, award, outcome FROM numbered_awards WHERE fits
