-- The entries of the lead list's latest snapshot.
SELECT *, trim(props['hs_linkedin_url'], WHITE_SPACE) AS link FROM entries WHERE on_lead_list
