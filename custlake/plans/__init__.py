"""Named jobs over a landing folder, and the ordered batch refresh."""
