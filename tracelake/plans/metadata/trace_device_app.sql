SELECT * FROM descriptions
