"""Plans for imputing missing incomes."""
