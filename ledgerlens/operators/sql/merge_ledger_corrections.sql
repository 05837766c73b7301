
-- uses: merged (m_ CTEs are the clean ledger of lines and corrections together)
SELECT * FROM m_clean
