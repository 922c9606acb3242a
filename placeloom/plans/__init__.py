"""Export specs and the DataFrame plans that execute them."""
