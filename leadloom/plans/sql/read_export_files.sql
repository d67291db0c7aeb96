SELECT * FROM csv_reactions
