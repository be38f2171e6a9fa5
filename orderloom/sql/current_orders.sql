-- uses: newest_docs
SELECT * FROM newest_docs WHERE is_delete IS DISTINCT FROM 1
