"""The text patterns behind the cell rules."""

# Any white space: ASCII space and controls, NEL, and every Unicode separator.
WHITE_SPACE = r"[\s\x0B\x85\p{Z}]"

# Optional sign, digits with at most one '.', optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
