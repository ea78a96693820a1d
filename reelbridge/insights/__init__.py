"""Analytics built by joining warehouse movies with the shooting locations dataset."""
