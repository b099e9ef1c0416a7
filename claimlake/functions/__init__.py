"""Column expressions shared by the operators: text, money, rules and dates."""
