-- uses: profiles
SELECT * EXCLUDE (stage) FROM profiles WHERE stage = 'clean'
