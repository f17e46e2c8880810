-- uses: page_chains
SELECT * EXCLUDE (elements) FROM page_chains
