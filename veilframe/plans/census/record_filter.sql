-- High school graduates in their thirties who work more than forty hours.
SELECT row_id, zip, age, sex, occupation, hours_per_week, target FROM census_people
WHERE education = 'HS-grad' AND age BETWEEN 30 AND 39 AND hours_per_week > 40
