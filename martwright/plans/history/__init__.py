"""Change history for prices and addresses, which a load collapses to one value per name."""
