"""The staging view and the four marts: daily summary, city profile, extreme days and weekly trends."""
