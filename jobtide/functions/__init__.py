"""Column expressions that normalise the board's free text: ids, names, dates, salaries, labels, places."""
