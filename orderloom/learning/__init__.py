"""Models trained on operator decisions and accepted orders."""
