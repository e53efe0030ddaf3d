"""Column functions and small numeric helpers shared by the operators."""
