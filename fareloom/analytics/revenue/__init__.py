"""Revenue and pricing analytics. No currency conversion is applied."""
