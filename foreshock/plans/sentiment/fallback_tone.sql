-- The tone of every entry when no model is supplied.
-- uses: entry_tone
SELECT entry_id, tone, 'lexicon' AS scorer FROM entry_tone
