"""Writers for match rows and exported report files."""
