WITH saved AS (
    SELECT volunteer_id, name, contact_info,
           TRY_CAST(regexp_extract(num_participated_in, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS counter
    FROM requests
    WHERE kind = 'save_volunteer' AND volunteer_id IS NOT NULL AND (num_participated_in IS NULL OR counter IS NOT NULL)
      AND (length(name) > 200 OR length(contact_info) > 50 OR length(tier) > 50) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY volunteer_id ORDER BY submitted_at DESC, request_id DESC) = 1
)
SELECT volunteer_id, name, num_participated_in, tier, contact_info, 'kept' AS outcome
FROM volunteers
ANTI JOIN saved USING (volunteer_id)
UNION ALL
SELECT volunteer_id, name, counter, if(counter >= 3, 'Experienced', 'Beginner'), contact_info,
       if(volunteer_id IN (SELECT volunteer_id FROM volunteers), 'updated', 'inserted')
FROM saved
