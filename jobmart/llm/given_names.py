"""Common given names by gender, by which a name is recognised and keeps its gender.

Names that often start a sentence as words (Will, May, Hope) are left out; they
are recognised after a form of address.
"""

from __future__ import annotations

FEMALE = """
Abigail Ada Adele Adriana Agatha Agnes Aisha Alba Alexandra Alexis Alice Alicia Alina Alison Allison Alma Amalia Amanda
Amber Amelia Amélie Amy Ana Anastasia Andrea Angela Angelika Angelina Ángela Anita Anja Anke Ann Anna Annabelle Anne
Annette Annie Antje Antonia Anaïs Ariana Ashley Astrid Audrey Aurélie Aurora Ava Barbara Bárbara Beate Beatrice Beatriz
Begoña Belén Bernadette Bertha Beth Bettina Betty Beverly Bianca Birgit Blanca Bonnie Brenda Brigitte Brittany Camila
Camille Candice Carina Carla Carmen Carol Carole Carolin Carolina Caroline Carolyn Catalina Caterina Catherine Cathy
Cecilia Céline Chantal Charlotte Chelsea Cheryl Chloe Chloé Christa Christel Christiane Christina Christine Cindy Claire
Clara Claudia Clémence Colleen Concepción Connie Consuelo Corinna Corinne Cornelia Cristina Crystal Cynthia Dagmar
Daniela Danielle Deborah Debra Delphine Denise Diana Diane Dolores Donna Doris Dorothea Dorothy Edith Eileen Elaine Elena
Eleanor Elfriede Elisa Elisabeth Élisabeth Elise Élise Elizabeth Elke Ella Ellen Élodie Eloise Elsa Elvira Emilia Emilie
Émilie Emily Emma Encarnación Erica Erika Erin Esmeralda Esperanza Estelle Esther Eugenia Eva Evelyn Fabienne Fatima
Fátima Felicia Fernanda Fiona Florence Frances Francesca Franziska Françoise Frieda Friederike Gabriela Gabriele Gabrielle
Gaëlle Geneviève Gerda Gertrud Gina Giovanna Gisela Giulia Gladys Gloria Grace Greta Gudrun Guadalupe Hannah Hanna Hannelore
Hazel Heather Hedwig Heide Heidi Heike Helen Helena Helene Hélène Helga Henrietta Hildegard Ida Ilse Imke Ines Inés Inge
Ingeborg Ingrid Inmaculada Irene Irina Iris Irma Isabel Isabella Isabelle Ivonne Jacqueline Jana Jane Janet Janice Janine
Jasmin Jasmine Jeanette Jeanne Jenna Jennifer Jenny Jessica Jill Joan Joanna Joanne Johanna Josefa Josefina Josephine
Joséphine Joyce Juana Judith Judy Julia Juliana Julie Juliette Justine Jutta Karen Karin Karina Karla Karolina Kate
Katharina Katherine Kathleen Kathrin Kathryn Kathy Katie Katja Katrin Kayla Kelly Kerstin Kim Kimberly Kirsten Klara
Kristen Kristin Kristina Laetitia Lara Latoya Laura Laure Lauren Laurence Lea Léa Leah Lena Leonie Leonor Leslie Leticia
Lilian Lillian Lily Linda Lisa Liselotte Lola Lora Lorena Loretta Lori Lotte Louise Lourdes Lucia Lucía Lucie Lucy Luisa
Luise Luna Lydia Lynn Madeleine Madison Magdalena Maja Manon Manuela Mara Marcela Margaret Margarete Margarita Margaux
Margot Marguerite Maria María Mariana Marianne Marie Marilyn Marina Marion Marisol Marlene Marlies Marta Martha Martina
Martine Mary Mathilde Maureen Megan Melanie Mélanie Melissa Mercedes Mia Michaela Michelle Mildred Miriam Mireille Molly
Monica Mónica Monika Monique Montserrat Muriel Nadia Nadine Nadja Nancy Naomi Natalia Natalie Nathalie Nicole Nina Noelia
Noémie Nora Norma Nuria Océane Odile Olga Olivia Paloma Pamela Patricia Paula Paulina Pauline Peggy Penelope Petra Phyllis
Pilar Rachel Raquel Rebecca Regina Renate Renée Rita Roberta Rocío Romina Rosa Rosalie Rosario Rosemarie Rosemary Roswitha
Ruth Sabine Sabrina Sally Samantha Sandra Sandrine Sara Sarah Selina Shannon Sharon Sheila Shirley Sibylle Sieglinde Sigrid
Silke Silvia Simone Sofia Sofía Solange Soledad Sonia Sonja Sophia Sophie Stacy Stefanie Stella Stephanie Stéphanie Susan
Susana Susanne Suzanne Svenja Sylvia Sylvie Tamara Tanja Tanya Tara Tatjana Teresa Thérèse Theresa Tiffany Tina Tracy Ulrike
Ursula Uschi Ute Valentina Valeria Valerie Valérie Vanessa Vera Veronica Verónica Veronika Véronique Victoria Viktoria
Viola Virginia Virginie Vivian Waltraud Wanda Wendy Wiebke Wilma Ximena Yolanda Yvette Yvonne Zoe Zoé
Агата Алевтина Александра Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Василиса Вера Вероника
Виктория Галина Дарья Диана Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина
Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса
Римма Светлана София Софья Таисия Тамара Татьяна Ульяна Юлия Яна
Αγγελική Αθηνά Αικατερίνη Αλεξάνδρα Αναστασία Άννα Αντωνία Αργυρώ Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ελευθερία
Ευαγγελία Ευτυχία Ζωή Θεοδώρα Ιωάννα Κατερίνα Κωνσταντίνα Μαρία Μαρίνα Νίκη Ξένια Όλγα Παναγιώτα Παρασκευή Σοφία Σταυρούλα
Στέλλα Φωτεινή Χριστίνα Χρυσούλα
""".split()

MALE = """
Aaron Abdullah Abraham Adam Adolf Adrian Adrián Adrien Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre
Alexei Alfonso Alfred Alfredo Ali Allen Álvaro Anatole Andreas Andrés Andrew André Ángel Anthony Antoine Anton Antonio
Armand Armando Arnaud Arnold Arthur Arturo Aurélien Axel Baptiste Bastian Beat Benedikt Benjamin Benjamín Benoît Bernard
Bernardo Bernd Bernhard Bertrand Björn Bob Boris Bradley Brandon Brian Bruce Bruno Bryan Burkhard Cameron Carl Carlos Cédric
César Charles Christian Christoph Christophe Christopher Claude Clemens Clément Craig Cristian Curtis Cyril Damien Dan
Daniel Darren David Dennis Denis Derek Detlef Didier Diego Dieter Dietmar Dirk Domingo Dominik Dominique Donald Douglas Dylan
Eberhard Eckhard Edgar Eduardo Edward Edwin Egon Elias Emil Emilio Emmanuel Enrique Eric Éric Erich Erik Ernesto Ernst Erwin
Esteban Ethan Étienne Eugen Eugene Eugène Evan Fabian Fabien Fabrice Federico Felipe Félix Felix Ferdinand Fernando Florian
Francisco Francis Franck Franco François Frank Franz Fred Frédéric Frederick Friedrich Fritz Gabriel Gary Gaël Geoffrey Georg
George Georges Gerald Gérard Gerardo Gerd Gerhard Germán Gert Gilbert Gilles Giovanni Giuseppe Gonzalo Gordon Gottfried
Gregor Gregory Grégory Guido Guillaume Guillermo Günter Günther Gustav Gustavo Guy Hans Harald Harold Harry Hartmut Hector
Héctor Heiko Heiner Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert Hermann Hervé Holger Horst Howard Hubert Hugo
Ian Ignacio Igor Ingo Isaac Ismael Ivan Iván Jack Jackson Jacob Jacques Jaime Jakob James Jamie Jan Jason Javier Jean Jeff
Jeffrey Jens Jeremy Jérémy Jérôme Jerry Jesse Jesús Jim Joachim Joaquín Jochen Joe Joel Joël Johann Johannes John Johnny
Jonas Jonathan Jordan Jordi Jorge Jörg José Josef Joseph Joshua Juan Jules Julian Julián Julien Julio Jürgen Justin Kai
Karl Karsten Keith Kenneth Kevin Klaus Konrad Konstantin Kurt Kyle Lars Larry Laurent Lawrence Lennart Leo Leon Léon Leonard
Leonardo Leopold Liam Logan Loïc Lorenzo Lothar Louis Luc Luca Lucas Ludovic Ludwig Luis Luka Lukas Lutz Manfred Manuel Marc
Marcel Marcelo Marco Marcos Marcus Mariano Mario Marius Mark Markus Martin Martín Marvin Mason Mateo Mathias Mathieu Mathis
Matteo Matthew Matthias Matthieu Maurice Mauricio Max Maxime Maximilian Michael Michel Miguel Mike Mohamed Mohammed Moritz
Nathan Nicholas Nicolás Nicolas Niklas Niels Nikolaus Nils Noah Norbert Olaf Oliver Olivier Omar Oscar Óscar Oskar Otto Owen
Pablo Pascal Patrice Patricio Patrick Paul Pedro Peter Philip Philipp Philippe Phillip Pierre Quentin Rafael Rainer Ralf Ralph
Ramón Randy Raphael Raphaël Raúl Raymond Reiner Reinhard Reinhold Rémi Remy René Ricardo Richard Robert Roberto Robin Rodrigo
Roger Roland Rolf Romain Roman Ronald Rubén Rüdiger Rudolf Russell Ryan Salvador Samuel Santiago Scott Sean Sebastian Sebastián
Sébastien Serge Sergio Siegfried Simon Stanislas Stefan Stephan Stéphane Stephen Steve Steven Sven Sylvain Terry Theodor Theodore
Théo Thibault Thierry Thomas Thorsten Tim Timo Timothy Tobias Todd Tom Tomás Torsten Travis Tristan Tyler Udo Ulrich Uwe Valentin
Vicente Victor Víctor Viktor Vincent Volker Walter Wayne Werner Wilfried Wilhelm William Willi Wolfgang Xavier Yannick Yves
Zachary
Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
Владислав Всеволод Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл
Константин Лев Леонид Максим Марк Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан
Тимофей Тимур Фёдор Эдуард Юрий Яков Ярослав
Αθανάσιος Αλέξανδρος Αναστάσιος Ανδρέας Αντώνης Απόστολος Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Ευάγγελος Ηλίας Θανάσης
Θεόδωρος Θωμάς Ιωάννης Κώστας Κωνσταντίνος Λευτέρης Μάριος Μιχάλης Νικόλαος Νίκος Παναγιώτης Παύλος Πέτρος Σπύρος Στέλιος
Σταύρος Στέφανος Σωτήρης Φώτης Χρήστος
""".split()
