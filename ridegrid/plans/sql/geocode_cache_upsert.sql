-- uses: newest_replies
SELECT * FROM newest_replies
