SELECT * FROM unlisted_leads
