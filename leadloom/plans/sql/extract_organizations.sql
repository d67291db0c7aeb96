SELECT * FROM organizations
