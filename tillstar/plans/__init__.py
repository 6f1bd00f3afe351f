"""The logical plans that jobs start from: the star join and the purchase history."""
