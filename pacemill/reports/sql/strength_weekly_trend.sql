-- uses: strength_weekly
SELECT * FROM strength_weekly WHERE week_start >= '2026-05-11'
