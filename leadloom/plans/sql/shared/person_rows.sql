-- The reactions of people with a profile link.
SELECT * FROM engagements WHERE profile_link IS NOT NULL AND company_name IS NULL AND company_url IS NULL
